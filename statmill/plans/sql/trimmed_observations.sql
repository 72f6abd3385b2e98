SELECT trim(COLUMNS(* EXCLUDE (released_at)), ' '), released_at FROM observations
