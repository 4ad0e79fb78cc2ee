SELECT guid, session, remote_addr, intime, outtime, inpage, outpage, referal, pagevisits,
    CASE WHEN last_received < '2024-03-01' THEN 1
        WHEN last_received < '2024-03-04' THEN 2 ELSE 3 END
        AS last_load
FROM visit_facts
