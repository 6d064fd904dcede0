-- uses: file_events
SELECT * FROM file_events WHERE event_type = 'created' AND starts_with(folder, 'uploads/') AND folder <> 'uploads/'
