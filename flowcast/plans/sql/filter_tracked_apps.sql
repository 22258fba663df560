SELECT * FROM appid_datapoint WHERE application IN ('DNS', 'DHCP', 'Radius', 'LDAP', 'Kerberos')
