SELECT *, timezone('Europe/Madrid', started_at)::DATE + day_offset AS target_day
FROM consolidation_runs
WHERE started_at IS NOT NULL
