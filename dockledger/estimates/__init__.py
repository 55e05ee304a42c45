"""Fast approximate queries with documented error margins, based on sketches and samples."""
