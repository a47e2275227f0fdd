"""Reports on issues, contributors, commit activity and commit history. Each maps documents to a DataFrame."""
