"""Writers for keyed tables, bulk payloads, search hosts and archives."""
