SELECT DISTINCT line, guid, time_local FROM parsed_lines WHERE on_time
