SELECT guid, session, remote_addr, intime, outtime, inpage, outpage, referal, pagevisits
FROM visit_facts
