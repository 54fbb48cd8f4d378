"""Small numpy routines that tasks run on bounded slices of rows."""
