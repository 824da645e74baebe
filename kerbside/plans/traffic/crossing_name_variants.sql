-- The unlisted crossing names with the listed names of the same folded form.
SELECT seen.location_name, records,
    min(listed.location_name) AS listed_name,
    count(DISTINCT listed.location_name) AS candidates
FROM (
    SELECT location_name, count(*) AS records
    FROM traffic_samples ANTI JOIN site_crossings USING (location_name)
    WHERE location_name IS NOT NULL
    GROUP BY ALL
) seen
LEFT JOIN site_crossings listed
    ON regexp_replace(replace(lower(nfc_normalize(seen.location_name)), 'ß', 'ss'), '[ \t\r\n]', '', 'g')
     = regexp_replace(replace(lower(nfc_normalize(listed.location_name)), 'ß', 'ss'), '[ \t\r\n]', '', 'g')
GROUP BY ALL
