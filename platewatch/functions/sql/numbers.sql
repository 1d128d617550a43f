-- Those of the `texts` that are numbers. Each is its signed `digits` times ten to the `power`, and
-- `whole` is its value if that is a 64-bit integer.
WITH parts AS (
    SELECT text, unnest(regexp_extract(
        text,
        '^[\p{Z}\t-\r\x1c-\x1f\x{85}]*([+-]?)(\d*)\.?(\d*)(?:[eE]([+-]?\d+))?[\p{Z}\t-\r\x1c-\x1f\x{85}]*$',
        ['sign', 'integral', 'fraction', 'exponent']
    ))
    FROM texts
),
scaled AS (
    SELECT text, replace(sign, '+', '') AS sign, trim(integral || fraction, '0') AS digits,
           coalesce(try_cast(exponent AS DOUBLE), 0) + length(integral) - length(rtrim(integral || fraction, '0'))
               AS power
    FROM parts
    WHERE integral || fraction <> ''
)
SELECT text, if(digits = '', '0', sign || digits) AS digits, if(digits = '', 0, power) AS power,
       CASE WHEN digits = '' THEN 0
            WHEN power BETWEEN 0 AND 19 THEN try_cast(sign || digits || repeat('0', power::INT) AS BIGINT)
       END AS whole
FROM scaled
