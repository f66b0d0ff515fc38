"""Pipeline stages of the quota service: decode, route, expire, grant, reply and log."""
