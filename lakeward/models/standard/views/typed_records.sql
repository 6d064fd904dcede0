-- Every lake row with typed times, calibration and measurement. What cannot be read is null.
SELECT
    record_id,
    lake_day,
    record_time,
    {{ ref('local_day') }}(record_time) AS local_day,
    calibration.*,
    measurement.*
FROM (
    SELECT
        record_id,
        make_date(year, month, day) AS lake_day,
        {{ ref('record_time') }}(`timestamp`) AS record_time,
        {{ ref('read_intrinsics') }}(intrinsics) AS calibration,
        {{ ref('read_results') }}(results) AS measurement
    FROM {{ ref('lake') }}
)
