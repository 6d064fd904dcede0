-- uses: csv_shapes
SELECT * FROM csv_shapes
