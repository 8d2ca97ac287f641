-- Revenue per user: the amount twentieth from the end, trailing empty fields removed.
WITH p AS (SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM export_lines WHERE export_name = 'revenue'),
q AS (SELECT CASE WHEN regexp_full_match(f[3], '[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS uid,
             TRY_CAST(f[len(f) - 19] AS DOUBLE) AS amount FROM p WHERE len(f) >= 30)
SELECT uid, sum(amount) AS revenue FROM q WHERE uid IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount) GROUP BY uid
