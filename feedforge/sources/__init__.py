"""Sources and sinks: descriptor files, generation requests, landed lines, text batches."""
