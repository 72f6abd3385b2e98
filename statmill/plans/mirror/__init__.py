"""Jobs that sync and audit a mirror of a publisher's web directories.

Jobs that only read the store accept ``mirror``, the ``target`` path of previous syncs. If it is
omitted, they read the ``store_objects`` and ``sync_states`` input tables.
"""
