from coverloom.cli import main

main()
