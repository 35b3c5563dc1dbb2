SELECT row_number() OVER (ORDER BY entry, piece_no) AS line_no, rtrim(piece, ' ') AS line
FROM (SELECT line_no AS entry, generate_subscripts(pieces, 1) AS piece_no, unnest(pieces) AS piece
      FROM (SELECT line_no, string_split(line, chr(10)) AS pieces FROM detail_lines))
