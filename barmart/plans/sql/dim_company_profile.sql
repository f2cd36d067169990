SELECT * FROM extract_versions
