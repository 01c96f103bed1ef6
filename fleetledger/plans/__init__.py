"""The warehouse's load jobs: staging, dictionary, history, dimensions, facts and publishing."""
