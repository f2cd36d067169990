"""Read and write web archives (WARC 1.1), and assemble their records into captures."""
