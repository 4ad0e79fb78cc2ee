SELECT * FROM visit_summaries
