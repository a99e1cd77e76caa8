SELECT report_id, sender,
       array_to_string(list_filter(recipients, lambda address: address <> ''), ', ') AS to_line
FROM report_recipients WHERE to_line <> ''
