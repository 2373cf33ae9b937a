SELECT * FROM ${clean_records repaired=true}
