-- One contact per e-mail address.
WITH
ck AS (SELECT lower(regexp_replace(email, '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g')) AS email_key, contact_id, firstname, lastname, company FROM contacts),
ci AS (SELECT email_key, min(contact_id) AS contact_id FROM ck WHERE email_key IS NOT NULL AND email_key <> '' GROUP BY email_key),
cix AS (SELECT ci.email_key, ci.contact_id, ck.firstname, ck.lastname, ck.company FROM ci JOIN ck ON ck.contact_id = ci.contact_id AND ck.email_key = ci.email_key)
SELECT * FROM cix
