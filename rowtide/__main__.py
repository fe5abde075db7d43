from rowtide.cli import main

main()
