SELECT * EXCLUDE (sound, first_staged), sound AND NOT stale AS passed FROM ($stage_audits)
