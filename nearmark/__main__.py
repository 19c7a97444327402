from nearmark.cli import main

main()
