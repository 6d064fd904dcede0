SELECT *, make_date(year, month, day) AS lake_day FROM lake_records
