-- source: feeds
-- Malformed data lines of the feed delivery and why the bronze load rejects each.
SELECT file, line_no, line, reason FROM classified_lines WHERE reason IS NOT NULL
