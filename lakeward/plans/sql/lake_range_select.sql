SELECT * FROM lake_records WHERE make_date(year, month, day) BETWEEN DATE '2024-12-20' AND DATE '2025-01-10'
