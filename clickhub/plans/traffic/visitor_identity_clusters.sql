WITH RECURSIVE cookies AS (
    SELECT guid, CASE WHEN remote_user NOT IN ('', '-') THEN remote_user END AS account,
        count(*) AS requests
    FROM clean_weblog
    WHERE guid NOT IN ('', '-')
    GROUP BY guid, account
), reach (guid, other) AS (
    SELECT guid, guid FROM cookies
    UNION
    SELECT far.guid, reach.other
    FROM reach
    JOIN cookies AS near ON near.guid = reach.guid
    JOIN cookies AS far ON far.account = near.account
    WHERE reach.other < far.guid
), members AS (
    SELECT guid, min(other) AS cluster_id FROM reach GROUP BY guid
), clusters AS (
    SELECT cluster_id, count(DISTINCT guid) AS cluster_guids,
        count(DISTINCT account) AS cluster_users, sum(requests)::BIGINT AS cluster_requests
    FROM members JOIN cookies USING (guid)
    GROUP BY cluster_id
)
SELECT * FROM members JOIN clusters USING (cluster_id)
