"""End-to-end warehouse jobs.  Each ``*_job``-style public function takes a session and the
folder holding the input tables, runs the job, and returns its result as a DataFrame."""
