-- uses: report_documents, envelopes
SELECT report_id, sender, to_line, 'Stock Report 2025-03-08 00:05' AS subject, body_text, body_html
FROM report_documents JOIN envelopes USING (report_id) JOIN watchlists USING (report_id)
WHERE send_email
