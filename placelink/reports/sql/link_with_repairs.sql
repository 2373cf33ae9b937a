WITH mended AS (SELECT * FROM ${link_two_passes repaired=true})
SELECT * EXCLUDE (old_probability) FROM ${link_changes earlier=link_two_passes later=mended}
