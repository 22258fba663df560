SELECT count(*) AS count, source, application, target_address, CAST(1 AS INTEGER) AS count_flag
FROM appid_datapoint
WHERE application IN ('DNS', 'DHCP', 'Radius', 'LDAP', 'Kerberos')
GROUP BY source, application, target_address
HAVING count(*) > 1400
