SELECT digital_channel, count(*) AS row_count, CAST(digital_channel = 'Paid' AS INTEGER) AS true_paid
FROM contacts
GROUP BY digital_channel
