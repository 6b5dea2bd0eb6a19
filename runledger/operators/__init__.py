"""Domain logic, implemented as DataFrame transformations.

Parameters are named after the data they hold. `events`, `inventory`, `catalog` and `results` are the
stored tables `run_events`, `file_inventory`, `path_catalog` and `run_results`. `launches` holds the
raw settings as entered, and `accepted` holds the validated settings from `validation.accepted`.
`outputs` holds the (`scenario`, `launch_id`, `path`) rows from `entries.find_new_outputs`.
"""
