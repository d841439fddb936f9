SELECT h.source_file,
       count(r.source_file)::BIGINT AS lines,
       count(*) FILTER (WHERE len(r.fields) = 1 AND r.fields[1] = '')::BIGINT AS blank_lines,
       count(*) FILTER (WHERE len(r.fields) > len(h.names))::BIGINT AS long_lines,
       count(*) FILTER (WHERE len(r.fields) < len(h.names) AND NOT (len(r.fields) = 1 AND r.fields[1] = ''))::BIGINT AS short_lines
FROM filing_headers h LEFT JOIN filing_rows r USING (source_file)
GROUP BY h.source_file
