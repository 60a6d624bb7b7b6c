"""Row operators: slots, quality mix, fault strategies, generation, parsing, profiling, loads."""
