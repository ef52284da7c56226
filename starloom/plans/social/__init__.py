"""The photo-sharing graph: users who follow each other and post, like and comment on photos."""
