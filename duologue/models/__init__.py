"""Models fitted to speech timing, faces and body pose."""
