"""End-to-end jobs.  Each public function reads landed tables from a folder
and returns the job's result as a DataFrame."""
