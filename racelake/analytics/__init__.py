"""Reports and analyses, each implemented as a DataFrame transformation."""
