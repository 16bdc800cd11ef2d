SELECT * EXCLUDE (status) FROM parsed_requests WHERE status = 'valid'
