"""Change feed monitoring: payloads, files, event sequences and latency."""
