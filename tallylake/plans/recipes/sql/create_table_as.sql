SELECT * FROM correction_requests
