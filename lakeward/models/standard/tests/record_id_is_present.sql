SELECT year, month, day FROM {{ ref('lake') }} WHERE record_id IS NULL
