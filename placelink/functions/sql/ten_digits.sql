-- The first ten digits of a phone behind one leading 1; null if there are fewer.
nullif(regexp_extract(regexp_replace(regexp_replace($text, '[^0-9]', '', 'g'), '^1', ''), '^[0-9]{10}'), '')
