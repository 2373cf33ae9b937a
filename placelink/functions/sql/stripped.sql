-- The text without outer Unicode white space.
regexp_replace($text, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+\z', '', 'g')
