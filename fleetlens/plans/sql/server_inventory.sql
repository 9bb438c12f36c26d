SELECT server_name, syncs_from_vendor, upstream_name, upstream_port, upstream_ssl, db_name, db_server,
       db_is_embedded, db_auth, version, port, protocol_version
FROM servers
