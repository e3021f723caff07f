-- An expression: the JSON text `utf8_json` with all but printable ASCII written as lower-case escapes.
array_to_string(list_transform(
    regexp_extract_all(utf8_json::VARCHAR, '\\u[0-9A-Fa-f]{4}|\\.|[ -\[\]-~]+|.'),
    lambda piece: CASE WHEN starts_with(piece, '\u') THEN lower(piece)
                       WHEN unicode(piece) < 127 THEN piece
                       WHEN unicode(piece) < 65536 THEN printf('\u%04x', unicode(piece))
                       ELSE printf('\u%04x\u%04x', 55296 + (unicode(piece) - 65536) // 1024,
                                   56320 + (unicode(piece) & 1023)) END), '')
