WITH tokenized AS (
    SELECT seq, time_local,
        string_split(rtrim(regexp_replace(line, '\[[^\]]*\]', time_local), ' '), ' ') AS tokens
    FROM legacy_log JOIN convert_legacy_log_times USING (seq)
), requests AS (
    SELECT seq, time_local, tokens[1] AS remote_addr, tokens[7] AS request, tokens[11] AS referer,
        md5(concat(tokens[1], ' ', array_to_string(tokens[12:], ' '))) AS guid
    FROM tokenized ANTI JOIN excluded_pages ON excluded_pages.request = tokens[7]
    WHERE len(tokens) >= 11 AND tokens[4] || ' ' || tokens[5] = time_local
        AND regexp_full_match(tokens[9], '[+-]?[0-9]+') AND TRY_CAST(tokens[9] AS INTEGER) < 400
), gaps AS (
    SELECT *,
        time_local::TIMESTAMP
            - lag(time_local::TIMESTAMP) OVER (PARTITION BY guid ORDER BY time_local, seq) AS gap
    FROM requests
), numbered AS (
    SELECT *,
        count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (PARTITION BY guid ORDER BY time_local, seq)
            AS visit_no
    FROM gaps
)
SELECT guid, md5(guid || ' ' || min(time_local)) AS session,
    first(remote_addr ORDER BY time_local, seq) AS remote_addr,
    min(time_local) AS intime, max(time_local) AS outtime,
    first(request ORDER BY time_local, seq) AS inpage,
    last(request ORDER BY time_local, seq) AS outpage,
    first(referer ORDER BY time_local, seq) AS referal,
    count(*)::INTEGER AS pagevisits
FROM numbered
GROUP BY guid, visit_no
