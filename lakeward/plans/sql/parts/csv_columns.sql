-- uses: csv_cells
SELECT object_key, bronze_day, text AS column_name, min(place) AS place FROM csv_cells WHERE row_no = 0 GROUP BY ALL
