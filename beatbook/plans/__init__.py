"""End-to-end batch jobs. Each writes its results to an output folder, then reads back and returns the main one."""
