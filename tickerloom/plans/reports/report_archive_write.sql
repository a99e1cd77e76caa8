-- uses: report_documents
SELECT '20250308_0005' AS run_stamp, report_id, 'Stock Report 2025-03-08 00:05 EET' AS page_title,
       body_text, body_html
FROM report_documents
