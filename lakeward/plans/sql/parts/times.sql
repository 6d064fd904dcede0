-- uses: time_texts
SELECT
    text,
    CASE WHEN p.y <> '0000' AND p.h < '24' AND p.s < '60' AND p.zm < '60' AND p.zh || p.zm <= '1800' THEN
        timezone('UTC', try(
            make_timestamp(p.y::INT, p.mo::INT, p.d::INT, p.h::INT, p.mi::INT, p.s::INT)
            + to_microseconds(rpad(p.f, 6, '0')::INT)
            - to_minutes((p.sign || '1')::INT * (('0' || p.zh)::INT * 60 + ('0' || p.zm)::INT))
        ))
    END AS iso_time,
    CASE WHEN regexp_full_match(text, '\d{10}') THEN to_timestamp(text::BIGINT) ELSE iso_time END AS record_time
FROM (
    SELECT text, regexp_extract(
        text,
        '^(\d{4})-(\d\d)-(\d\d)[T ](\d\d):(\d\d):(\d\d)(?:\.(\d{1,6}))?(?:Z|([+-])(\d\d):(\d\d))?$',
        ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'sign', 'zh', 'zm']
    ) AS p
    FROM time_texts
)
