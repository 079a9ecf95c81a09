"""Running streaming queries: output modes, checkpoints, sinks and recounts."""
