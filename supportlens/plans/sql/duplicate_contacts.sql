-- Addresses shared by several contacts.
WITH
ck AS (SELECT lower(regexp_replace(email, '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g')) AS email_key, contact_id, firstname, lastname, company FROM contacts)
SELECT email_key, count(*) AS contacts, list(contact_id ORDER BY contact_id) AS contact_ids, min(contact_id) AS kept_id FROM ck WHERE email_key IS NOT NULL AND email_key <> '' GROUP BY email_key HAVING count(*) > 1
