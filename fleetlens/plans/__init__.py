"""Jobs over a folder of input tables.

Each job takes a session and the folder holding the input tables and returns
the result as a DataFrame; jobs that must write (reports, stream sinks,
checkpoints) do so below the session's checkpoint folder.
"""
