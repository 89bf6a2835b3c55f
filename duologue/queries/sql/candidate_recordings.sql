-- uses: entries
SELECT file_id, vendor_id, batch_idx, archive_idx, line_no
FROM entries
WHERE label = 'improvised' AND split = 'dev' AND vendor_id IN ('00', '01')
