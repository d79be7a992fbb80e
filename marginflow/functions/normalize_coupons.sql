-- Coupon family of every export line.
SELECT seq, (CASE WHEN regexp_replace(coupon, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') IS NULL OR regexp_replace(coupon, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') IN ('', 'nan', 'None') THEN '' WHEN upper(regexp_replace(coupon, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('FRETE0', 'FRETE 0') THEN 'FRETE0' WHEN regexp_matches(regexp_replace(coupon, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '(?i)^bonifiq[0-9]') THEN 'BonifiQ ' || regexp_extract(regexp_replace(coupon, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+', 0) || '%' WHEN regexp_matches(regexp_replace(coupon, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '(?i)^produto[0-9]{4}-') THEN 'X (link produto)' ELSE upper(regexp_replace(coupon, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) END) AS coupon_group FROM order_lines
