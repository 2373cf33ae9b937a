-- The stripped text in upper case. DuckDB maps single characters only, so two common expansions are spelt out.
upper(replace(replace(${stripped text=$text}, 'ß', 'ss'), 'ﬁ', 'fi'))
