-- The text without ASCII punctuation other than the backslash, stripped and in upper case.
list_transform([regexp_replace($text, '[!-/:-@\[\]-`{-~]', '', 'g')], lambda bare: ${upper_stripped text=bare})[1]
