-- Jaro-Winkler similarity over code points. DuckDB compares bytes, so other text is respelt in ASCII first.
coalesce(round(CASE
    WHEN $a = '' OR $b = '' THEN 0
    WHEN strlen($a || $b) = length($a || $b) THEN jaro_winkler_similarity($a, $b)
    ELSE list_transform([list_distinct(string_split($a || $b, ''))], lambda letters: jaro_winkler_similarity(
        array_to_string(list_transform(string_split($a, ''), lambda c: chr(list_position(letters, c))), ''),
        array_to_string(list_transform(string_split($b, ''), lambda c: chr(list_position(letters, c))), '')
    ))[1]
END, 9), 0)
