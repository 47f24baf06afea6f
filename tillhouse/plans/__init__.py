"""End-to-end pipelines that compose the jobs for a scheduler to run."""
