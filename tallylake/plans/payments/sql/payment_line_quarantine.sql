SELECT dt, line, reason, rejected FROM ($screened_lines) WHERE reason IS NOT NULL
