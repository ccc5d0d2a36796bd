-- A pattern for the Unicode white space at either end of a text.
'^[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+$'
